-- uses: finding_counts, profile_keys, profile_columns, check_foreign_keys
SELECT check_name, tabla, columna, findings FROM finding_counts
UNION ALL SELECT 'duplicate_key', tabla, key_column, surplus_rows FROM profile_keys
UNION ALL SELECT 'missing', tabla, columna, missing_cells FROM profile_columns
UNION ALL SELECT 'orphan', child_table, fk_column, orphan_rows FROM check_foreign_keys
