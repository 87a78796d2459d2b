"""Reports on trend momentum, score composition and audiences."""
