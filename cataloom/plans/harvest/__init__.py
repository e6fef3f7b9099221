"""Jobs that load, maintain and publish the catalog."""
