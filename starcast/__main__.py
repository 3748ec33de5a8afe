"""``python -m starcast INPUT_FOLDER PAIRS_FILE OUTPUT`` runs the prediction job."""

from starcast.cli.predict import main

if __name__ == "__main__":
    main()
