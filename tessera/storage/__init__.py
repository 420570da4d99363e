"""Where jobs keep state: checkpoints, scratch tables and the layered warehouse."""
