-- Every distinct event of the log (the feed from before the first position).
SELECT DISTINCT * FROM holder_changes
