-- uses: source_profile_report
SELECT dataset, row_count, column_count FROM source_profile_report WHERE dataset NOT LIKE '%deduped'
