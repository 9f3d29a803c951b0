-- uses: result_by_release
SELECT * EXCLUDE (release) FROM result_by_release WHERE release = 'updated'
