"""Analysis of magnet temperature and stator yoke state in electric motor test-bench readings."""
