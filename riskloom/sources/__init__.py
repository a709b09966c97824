"""Read inputs with explicit schemas, and write results and intermediate tables."""
