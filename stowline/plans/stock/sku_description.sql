WITH marked AS (
  SELECT *, contains(upper(color), 'NBSP') OR contains(color, '#160') AS blank FROM sku_master
)
SELECT
  sku,
  if(blank, sze, sze || ' ' || color) AS description,
  if(blank, sze, concat_ws(' ', sze, color)) AS description_corrected
FROM marked
