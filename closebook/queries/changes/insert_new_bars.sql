-- uses: new_feed_bars
SELECT * FROM new_feed_bars
