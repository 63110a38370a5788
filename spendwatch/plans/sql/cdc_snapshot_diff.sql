-- Change events between two table states, by key, compared null-safely.
SELECT CASE WHEN o.id IS NULL THEN 'I' WHEN n.id IS NULL THEN 'D' ELSE 'U' END AS op,
       coalesce(n.id, o.id) AS id,
       CASE WHEN n.id IS NULL THEN o.first_name ELSE n.first_name END AS first_name,
       CASE WHEN n.id IS NULL THEN o.last_name ELSE n.last_name END AS last_name,
       CASE WHEN n.id IS NULL THEN o.dob ELSE n.dob END AS dob,
       CASE WHEN n.id IS NULL THEN o.email ELSE n.email END AS email,
       CASE WHEN n.id IS NULL THEN o.avg_credit_spend ELSE n.avg_credit_spend END AS avg_credit_spend,
       CASE WHEN n.id IS NULL THEN o.tier ELSE n.tier END AS tier,
       CASE WHEN n.id IS NULL THEN o.credit_limit ELSE n.credit_limit END AS credit_limit,
       CASE WHEN n.id IS NULL THEN o.notes ELSE n.notes END AS notes
FROM holders_t0 o FULL OUTER JOIN holders_t1 n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL
   OR o.first_name IS DISTINCT FROM n.first_name OR o.last_name IS DISTINCT FROM n.last_name
   OR o.dob IS DISTINCT FROM n.dob OR o.email IS DISTINCT FROM n.email
   OR o.avg_credit_spend IS DISTINCT FROM n.avg_credit_spend OR o.tier IS DISTINCT FROM n.tier
   OR o.credit_limit IS DISTINCT FROM n.credit_limit OR o.notes IS DISTINCT FROM n.notes
