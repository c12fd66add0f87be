-- Comma tag text of rules and users as lists and back.
SELECT 'quality_rules' AS origen, doc_id, list_filter(list_transform(string_split(coalesce(tags_config, ''), ','), lambda p: regexp_replace(p, '^\s+|\s+$', '', 'g')), lambda p: p <> '') AS tags,
       array_to_string(list_filter(list_transform(string_split(coalesce(tags_config, ''), ','), lambda p: regexp_replace(p, '^\s+|\s+$', '', 'g')), lambda p: p <> ''), ', ') AS tags_text FROM quality_rules
UNION ALL
SELECT 'gov_users', doc_id, list_filter(list_transform(string_split(coalesce(tags, ''), ','), lambda p: regexp_replace(p, '^\s+|\s+$', '', 'g')), lambda p: p <> ''), array_to_string(list_filter(list_transform(string_split(coalesce(tags, ''), ','), lambda p: regexp_replace(p, '^\s+|\s+$', '', 'g')), lambda p: p <> ''), ', ') FROM gov_users
