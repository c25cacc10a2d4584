SELECT report_id, line_no, line_text, reason FROM judged_lines
WHERE reason IS NOT NULL AND stripped NOT IN (
    '', 'DISKGROUP,SnapTime,Total MB,Free MB,Required Mirror Free MB,Usable File MB'
)
