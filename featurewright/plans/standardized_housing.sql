-- Housing features standardized with the mean and population deviation of all rows (constant -> 0).
WITH s AS (SELECT avg(CASE WHEN isfinite(MedInc) THEN MedInc END) AS m_MedInc, stddev_pop(CASE WHEN isfinite(MedInc) THEN MedInc END) AS s_MedInc, avg(CASE WHEN isfinite(HouseAge) THEN HouseAge END) AS m_HouseAge, stddev_pop(CASE WHEN isfinite(HouseAge) THEN HouseAge END) AS s_HouseAge, avg(CASE WHEN isfinite(AveRooms) THEN AveRooms END) AS m_AveRooms, stddev_pop(CASE WHEN isfinite(AveRooms) THEN AveRooms END) AS s_AveRooms, avg(CASE WHEN isfinite(AveBedrms) THEN AveBedrms END) AS m_AveBedrms, stddev_pop(CASE WHEN isfinite(AveBedrms) THEN AveBedrms END) AS s_AveBedrms, avg(CASE WHEN isfinite(Population) THEN Population END) AS m_Population, stddev_pop(CASE WHEN isfinite(Population) THEN Population END) AS s_Population, avg(CASE WHEN isfinite(AveOccup) THEN AveOccup END) AS m_AveOccup, stddev_pop(CASE WHEN isfinite(AveOccup) THEN AveOccup END) AS s_AveOccup, avg(CASE WHEN isfinite(Latitude) THEN Latitude END) AS m_Latitude, stddev_pop(CASE WHEN isfinite(Latitude) THEN Latitude END) AS s_Latitude, avg(CASE WHEN isfinite(Longitude) THEN Longitude END) AS m_Longitude, stddev_pop(CASE WHEN isfinite(Longitude) THEN Longitude END) AS s_Longitude FROM housing_blocks)
SELECT block_id,
  CASE WHEN NOT isfinite(MedInc) THEN NULL WHEN s_MedInc = 0 THEN 0.0 ELSE (MedInc - m_MedInc) / s_MedInc END AS MedInc,
  CASE WHEN NOT isfinite(HouseAge) THEN NULL WHEN s_HouseAge = 0 THEN 0.0 ELSE (HouseAge - m_HouseAge) / s_HouseAge END AS HouseAge,
  CASE WHEN NOT isfinite(AveRooms) THEN NULL WHEN s_AveRooms = 0 THEN 0.0 ELSE (AveRooms - m_AveRooms) / s_AveRooms END AS AveRooms,
  CASE WHEN NOT isfinite(AveBedrms) THEN NULL WHEN s_AveBedrms = 0 THEN 0.0 ELSE (AveBedrms - m_AveBedrms) / s_AveBedrms END AS AveBedrms,
  CASE WHEN NOT isfinite(Population) THEN NULL WHEN s_Population = 0 THEN 0.0 ELSE (Population - m_Population) / s_Population END AS Population,
  CASE WHEN NOT isfinite(AveOccup) THEN NULL WHEN s_AveOccup = 0 THEN 0.0 ELSE (AveOccup - m_AveOccup) / s_AveOccup END AS AveOccup,
  CASE WHEN NOT isfinite(Latitude) THEN NULL WHEN s_Latitude = 0 THEN 0.0 ELSE (Latitude - m_Latitude) / s_Latitude END AS Latitude,
  CASE WHEN NOT isfinite(Longitude) THEN NULL WHEN s_Longitude = 0 THEN 0.0 ELSE (Longitude - m_Longitude) / s_Longitude END AS Longitude,
  MedHouseVal
FROM housing_blocks, s
