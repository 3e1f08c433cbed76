SELECT line_id, file_name, line_no, raw_line, reason FROM data_lines WHERE reason IS NOT NULL
