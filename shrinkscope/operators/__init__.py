"""Stock-take operators: lazy DataFrame transformations over enriched count lines."""
