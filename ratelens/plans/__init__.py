"""Jobs over the surveillance tables: each takes a session and a folder of tables."""
