-- uses: overdoses_by_release
SELECT * FROM overdoses_by_release WHERE release = 'published' AND age >= 18
