-- Result sizes of the standard searches with every parameter unset.
SELECT 'incident_search' AS search, count(*) AS matches FROM incidents
UNION ALL SELECT 'incident_search_fields', count(*) FROM incidents
UNION ALL SELECT 'request_search', count(*) FROM work_requests
UNION ALL SELECT 'request_search_fields', count(*) FROM work_requests
UNION ALL SELECT 'rule_search', count(*) FROM quality_rules
UNION ALL SELECT 'rule_search_record', count(*) FROM quality_rules
UNION ALL SELECT 'user_search', count(*) FROM gov_users
UNION ALL SELECT 'request_search_with_ancestors', count(*) FROM work_requests
