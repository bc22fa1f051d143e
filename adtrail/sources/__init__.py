"""Where messages and tables come from: landed logs, topics and catalog files."""
