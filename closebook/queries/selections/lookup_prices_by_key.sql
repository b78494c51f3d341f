SELECT *
FROM security_prices AS p
WHERE EXISTS (FROM price_patches AS k WHERE k.secid = p.secid AND (k.date IS NULL OR k.date = p.date))
