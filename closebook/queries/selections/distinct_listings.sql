SELECT DISTINCT symbol, exchange FROM listings
