"""DataFrame transformations for the polygenic scoring pipeline."""
