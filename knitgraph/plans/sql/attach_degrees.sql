SELECT u, v, u_degree, v_degree FROM edge_degrees
