SELECT u, v, center FROM wedges JOIN edges USING (u, v)
