SELECT avg(coefficient) FILTER (WHERE triangles >= 1) AS listed_average,
  avg(coefficient) FILTER (WHERE degree >= 2) AS degree2_average,
  avg(coalesce(coefficient, 0.0)) AS all_average FROM with_zeros
