SELECT sku, sze, color FROM sku_master WHERE color ILIKE '%nbsp%' OR contains(color, '#160')
