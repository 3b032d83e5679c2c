"""Market analytics on the Silver layer, implemented as DataFrame transformations."""
