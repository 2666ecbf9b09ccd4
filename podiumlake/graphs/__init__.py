"""Graph jobs over regions, places, athletes and countries."""
