SELECT src AS source, file_path, line_no, status AS reason, raw_length AS length
FROM w_lines WHERE status <> 'ok' ORDER BY file_path, line_no
