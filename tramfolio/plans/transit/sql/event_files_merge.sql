SELECT * FROM uploaded_events
