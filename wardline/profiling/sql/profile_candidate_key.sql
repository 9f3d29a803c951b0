-- uses: source_profile_report
SELECT * FROM source_profile_report WHERE dataset IN ('raw_medications', 'raw_allergies', 'raw_procedures')
