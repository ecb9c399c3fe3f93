SELECT degree, count(*) AS vertices, avg(coefficient) AS average_coefficient
FROM with_zeros WHERE degree >= 2 GROUP BY degree
