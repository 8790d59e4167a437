SELECT segment_id, n_anchor_lines, n_links, n_link_pages, n_bad FROM segment_yields
