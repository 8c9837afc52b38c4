-- uses: baskets
WITH RECURSIVE occurrences AS (
  SELECT shipment_id, [sku] AS skus FROM baskets
  UNION ALL
  SELECT shipment_id, list_append(skus, sku)
  FROM occurrences
  JOIN baskets USING (shipment_id)
  WHERE sku > skus[-1] AND length(skus) < 4
  QUALIFY count(*) OVER (PARTITION BY skus, sku) >= 5
)
SELECT array_to_string(skus, ',') AS bundle, length(skus)::INT AS n_skus, count(*) AS shipments
FROM occurrences
WHERE length(skus) >= 3
GROUP BY skus
