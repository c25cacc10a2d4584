SELECT * FROM valid_lines v
WHERE EXISTS (
    SELECT 1 FROM report_lines r
    WHERE r.report_id = v.report_id AND r.line_no <= v.line_no AND starts_with(r.line_text, 'DATA')
)
