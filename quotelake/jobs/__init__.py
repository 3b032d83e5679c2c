"""The batch jobs. Each takes a session and the lake root, reads stored layers and writes the next."""
