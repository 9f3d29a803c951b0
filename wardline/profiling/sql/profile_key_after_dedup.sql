-- uses: source_profile_report
SELECT * FROM source_profile_report WHERE dataset = 'raw_medications_deduped'
