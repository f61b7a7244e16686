"""DataFrame-to-DataFrame operators: cleaning, stratified splits, profiles, topic statistics."""
