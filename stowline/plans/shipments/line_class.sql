-- uses: stock_coverage
SELECT
  shipment_id,
  if(n_skus = 1, 'SINGLE-LINE', 'MULTI-LINE') AS reno_class,
  if(n_skus = 1 AND covered, 'SINGLE-LINE', 'MULTI-LINE') AS indy_class
FROM stock_coverage
