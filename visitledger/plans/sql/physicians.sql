-- uses: provider_matches
SELECT DISTINCT hospcode, doctor FROM provider_matches WHERE is_physician
