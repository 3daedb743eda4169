"""The warehouse models as pure transformations: staging views, marts, reports and dimensions."""
