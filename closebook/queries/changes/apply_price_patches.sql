-- uses: patched_prices
SELECT * EXCLUDE (last_patch_id) FROM patched_prices
