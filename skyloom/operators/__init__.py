"""DataFrame operators: acquisition, discovery, load, reports and models."""
