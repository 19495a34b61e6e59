"""Plan-shaping helpers and the composed batch job."""
