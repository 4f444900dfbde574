-- uses: global_summary
SELECT * FROM global_summary
