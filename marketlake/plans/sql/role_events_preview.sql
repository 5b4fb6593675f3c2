SELECT event_time, name, role, source_file, line_no
FROM (SELECT DISTINCT * FROM role_events)
ORDER BY source_file, line_no LIMIT 20
