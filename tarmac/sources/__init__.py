"""Reading and writing: input tables, landed files, the flight topic, stored views and state folders."""
