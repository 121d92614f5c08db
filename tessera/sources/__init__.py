"""Table reads with declared schemas, byte-block scans and generated inputs."""
