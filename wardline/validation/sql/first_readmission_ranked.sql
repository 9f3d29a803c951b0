-- uses: first_readmission
FROM first_readmission
