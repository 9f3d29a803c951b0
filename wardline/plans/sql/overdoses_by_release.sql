-- uses: aged_by_release
SELECT * FROM aged_by_release WHERE reason = 'Drug overdose' AND began::DATE > DATE '1999-07-15'
