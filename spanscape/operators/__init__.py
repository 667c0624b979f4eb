"""DataFrame operators: validation, conversion, structure, throughput and offsets."""
