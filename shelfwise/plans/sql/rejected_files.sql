SELECT file_path, reason FROM classified_files WHERE status = 'rejected'
