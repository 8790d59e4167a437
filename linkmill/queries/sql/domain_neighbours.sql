-- Both directions of every edge of the domain graph.
SELECT source_domain AS domain_name, target_domain AS neighbour FROM domain_link_graph
UNION
SELECT target_domain, source_domain FROM domain_link_graph
