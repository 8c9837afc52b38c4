SELECT priority_code, count(*) AS uses, upper(trim(priority_code, ' ')) AS priority
FROM exporting_flags
GROUP BY priority_code
