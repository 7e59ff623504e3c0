SELECT * FROM node_edges
