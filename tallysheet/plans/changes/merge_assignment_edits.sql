-- The sheet after each row's last edit.
SELECT * EXCLUDE (edit_id, version), edit_id AS last_edit_id FROM text_versions WHERE version = 'after'
