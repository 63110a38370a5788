-- Each distinct event with the date of birth replaced by the mask.
SELECT DISTINCT seq, id, '<xxxx-xx-xx>' AS dob, email FROM holder_changes
