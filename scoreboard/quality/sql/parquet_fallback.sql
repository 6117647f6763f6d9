SELECT *, 'bronze' AS source FROM bronze
