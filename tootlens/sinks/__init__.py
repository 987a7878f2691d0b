"""Writers for topics, folders, the console and dashboard snapshots."""
