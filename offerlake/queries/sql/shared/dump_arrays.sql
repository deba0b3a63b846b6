-- Each dump with its elements, which are null if it holds no JSON array.
SELECT file_path, as_list(content) AS elements FROM dump_files WHERE ends_with(file_path, '.json')
