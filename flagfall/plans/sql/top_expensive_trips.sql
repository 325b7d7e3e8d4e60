SELECT * FROM $labelled_winners WHERE position <= 5
