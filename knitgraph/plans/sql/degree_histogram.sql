SELECT degree, count(*) AS vertices FROM degrees GROUP BY degree
