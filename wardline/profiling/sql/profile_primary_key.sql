-- uses: source_profile_report
SELECT * FROM source_profile_report WHERE dataset IN ('raw_patients', 'raw_encounters')
