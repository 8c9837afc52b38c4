-- uses: positions
SELECT * EXCLUDE (edition) FROM positions WHERE edition = 'original'
