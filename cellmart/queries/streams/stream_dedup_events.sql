-- uses: stream_silver
SELECT DISTINCT * FROM stream_silver
