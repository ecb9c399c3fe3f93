SELECT u, v, center FROM wedges
