-- uses: dock_columns
SELECT * EXCLUDE (edition) FROM dock_columns WHERE edition = 'original'
