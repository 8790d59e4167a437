SELECT domain_name, n_neighbours, coalesce(n_closed, 0) AS n_triangles,
       if(n_neighbours < 2, 0, 2 * n_triangles / (n_neighbours * (n_neighbours - 1)))
           AS coefficient
FROM (SELECT domain_name, count(*) AS n_neighbours FROM domain_neighbours GROUP BY ALL)
LEFT JOIN (
    SELECT a.domain_name, count(*) AS n_closed
    FROM domain_neighbours AS a
    JOIN domain_neighbours AS b ON b.domain_name = a.neighbour AND b.domain_name < b.neighbour
    JOIN domain_neighbours AS c ON c.domain_name = b.neighbour AND c.neighbour = a.domain_name
    GROUP BY ALL
) USING (domain_name)
